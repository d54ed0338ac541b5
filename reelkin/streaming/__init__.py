"""Stored tables that Structured Streaming keeps current.

No row is ever too late here: a rating from last year still changes a user's cluster. The streams
therefore have no watermarks, and each ends up with the rows that the batch job computes from the
same input, whatever the order, the batch boundaries and the restarts.

They keep no streaming state. What they must remember lies in sorted tables, of which a batch reads
the part that it touches, and storing a batch twice has the effect of storing it once.
"""
