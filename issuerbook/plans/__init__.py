"""Table definitions as DataFrame transformations. `issuerbook.jobs` handles reading and writing."""
