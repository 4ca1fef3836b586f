"""Progress of streaming queries, every micro-batch of it."""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class ProgressLog(StreamingQueryListener):
    """Keeps each progress event as it arrives (a query itself keeps only its last hundred)."""

    def __init__(self):
        self._events: dict[str, list] = {}
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._change:
            self._events.setdefault(str(event.progress.runId), []).append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def finished(self, query: StreamingQuery, timeout: float = 60.0) -> list:
        """All progress of a stopped query; events arrive a little after it stops."""
        with self._change:
            if not self._change.wait_for(lambda: str(query.runId) in self._ended, timeout):
                raise TimeoutError("the query's last progress did not arrive")
            return self._events.get(str(query.runId), [])
