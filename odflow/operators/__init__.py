"""DataFrame-to-DataFrame operators of the O&D domain."""
