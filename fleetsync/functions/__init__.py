"""Column expressions and the few vectorised Python helpers the operators share."""
