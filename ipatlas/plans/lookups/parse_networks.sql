SELECT block_ord, network, prefix_len, range_start, range_end, canonical_network FROM blocks
