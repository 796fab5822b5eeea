"""Streaming jobs that update stored tables as files, sales and corrections arrive.

No stream uses a watermark: a sale counts toward its sale date however late it arrives. Each
function returns a ``StreamJob``, which can run continuously or until it has caught up. Restarting
the same job on the same warehouse resumes without losing or duplicating rows.
"""
