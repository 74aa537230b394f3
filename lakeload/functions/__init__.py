"""Column expressions: row rules, text encoding and fingerprints, zone-independent time arithmetic."""
