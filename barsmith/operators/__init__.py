"""DataFrame -> DataFrame operators, keyed by ticker with an explicit time order."""
