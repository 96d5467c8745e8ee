"""Per-visitor analysis of the request log. Requests with a null ``visitor_id`` are excluded."""
