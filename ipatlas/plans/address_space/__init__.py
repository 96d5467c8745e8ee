"""Jobs that analyze how blocks divide the IPv4 address space, independent of traffic."""
