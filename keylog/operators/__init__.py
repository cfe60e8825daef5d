"""DataFrame operators: keyed scans, changelog tables, lookups and periodic changelogs."""
