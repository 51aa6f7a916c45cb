"""DataFrame -> DataFrame operators. They do no I/O, so batch and streaming jobs share them."""
