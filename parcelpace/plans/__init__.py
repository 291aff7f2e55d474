"""Analyses implemented as DataFrame transformations, grouped by subject area.

Each area's ``queries`` module applies them to a source folder under a stable query name. The
``.sql`` file of the same name is the plain SQL reference implementation used by the tests.
"""
