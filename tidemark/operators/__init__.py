"""DataFrame operators of range upkeep: ranges, policies, audits, storage and lifecycle."""
