"""DataFrame operators: de-duplication, ordered scans, registry, audits, profiles."""
