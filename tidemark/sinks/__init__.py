"""Writers: idempotent batch publishing, bulk index files, file topics, the keyed-table log."""
