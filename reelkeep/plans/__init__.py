"""The jobs. Each takes a session and a folder, and returns its result as a DataFrame.

A job that stores something takes a ``target`` folder, and otherwise uses a new shared one. The
``.sql`` file beside a job states the same result in plain DuckDB SQL, and the tests compare the
two.
"""
