"""Named jobs: each reads a folder of tables, applies the operators with the
standard parameters of the adoption study and returns a DataFrame."""
