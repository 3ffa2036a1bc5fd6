"""Graph algorithms over edge DataFrames, designed to handle high-degree nodes and long chains."""
