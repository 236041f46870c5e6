"""Reading the store's exports, resolving live cells, and writing results."""
