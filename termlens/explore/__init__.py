"""Table profiling and ad hoc SQL."""
