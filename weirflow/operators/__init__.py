"""DataFrame operators that process many sensor series at once, including series too large for a single task."""
