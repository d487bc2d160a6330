"""Read detector output and write results."""
