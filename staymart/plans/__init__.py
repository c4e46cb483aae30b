"""Domain logic: DataFrame transformations and the loads built on them."""
