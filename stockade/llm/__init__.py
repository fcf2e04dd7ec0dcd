"""Jobs that prepare text for language-model training: filters, deduplication, decontamination, sharding, packing."""
