"""Company reference data: listings, industries, themes, descriptions, and the master table that joins them."""
