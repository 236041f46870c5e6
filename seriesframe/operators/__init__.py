"""DataFrame operators: dictionary lookups, filters, decoders, catalogs and joins."""
