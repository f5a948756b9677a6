"""Reading deliveries and lookups, and writing tables, copies and reports."""
