SELECT * FROM numbered_cells WHERE labelled AND value IS NOT NULL
