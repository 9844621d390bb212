"""Output sinks: the keyed store, report tables, text files, SequenceFile packs and the catalog."""
