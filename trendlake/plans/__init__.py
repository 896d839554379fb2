"""Jobs: operators wired to tables in storage, with their default parameters."""
