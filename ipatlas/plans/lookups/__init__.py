"""Jobs that parse IP addresses and geolocate the request log."""
