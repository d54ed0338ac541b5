"""DataFrame transformations.

Schemas shared between operators:

ratings      ``user_id, item_id, rating``; one row per user and item
answers      ``guest_id, item_id, rating``; ratings from new users, where 0 means "not seen"
catalog      ``item_id, title, genres``; one row per item
pairs        ``src, dst, distance, support``; one row per co-rated item pair, with ``src > dst``
edges        pairs in both directions
chain        ``src, dst, is_seed, distance``; the edges of the similarity chain
centers      ``cluster_id, item_id, weight``; missing items have weight 0
assignments  ``user_id, cluster_id, distance``

A raw log may contain any number of rows per user, so it is first reduced to one row per user and
item. This bounds the rows per user, but items can still be skewed: nearly every user may rate the
same item.
"""
