"""Who may read what of the curated orders: views, grants, and SQL run under a role.

These controls hold for people who reach the data through them. Anyone who can read the files or run
code in the session can go around them, so storage permissions must keep such users out.
"""
