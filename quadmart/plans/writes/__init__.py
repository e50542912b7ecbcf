"""Jobs that modify the marketplace: inserts, sanctions, updates and deletes.

Each job reads its requests from ``source`` and updates the working copy in ``target``. A run commits
all its tables atomically, and a request already processed for that target is never applied again.
"""
