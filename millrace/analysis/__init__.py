"""Reports on payloads, events, metrics and load trials, implemented as DataFrame transformations."""
