"""Jobs: each composes operators over the project tables in a data folder."""
