"""Request traffic by origin and time. Duplicate rows are counted unless a job states otherwise."""
