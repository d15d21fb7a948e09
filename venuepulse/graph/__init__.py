"""Friend graph algorithms, implemented as joins and aggregations that tolerate skew from high-degree users."""
