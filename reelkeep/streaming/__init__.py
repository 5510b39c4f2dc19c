"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the files added to its data directory since the last run with the same
``target``, then stops. If ``every`` is set to a trigger interval such as ``"1 minute"``, the job
keeps running instead.

Late rows are never dropped, so no job uses a watermark. State that must be retained indefinitely
is kept in stored tables rather than the state store.
"""
