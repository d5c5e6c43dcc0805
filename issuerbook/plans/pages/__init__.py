"""Parse landed web pages into structured rows. Parsing needs no shuffle, and failed pages produce no rows."""
