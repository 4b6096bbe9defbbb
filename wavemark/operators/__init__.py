"""DataFrame operators: watermarks, merges, audit rows, ranking, key sets."""
