"""Column-level helpers: arithmetic with IEEE semantics, feed number cleaning,
date parsing and the trend rule expressions."""
