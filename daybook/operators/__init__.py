"""Generic DataFrame transformations, independent of the brokerage domain."""
