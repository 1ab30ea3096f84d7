"""The mission's batch jobs, composed from the operators. They take DataFrames and a warehouse."""
