"""Pure DataFrame transforms. None of them runs a Spark action."""
