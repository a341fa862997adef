"""Fault injection helpers for testing that jobs can resume after a crash."""


class SimulatedCrash(RuntimeError):
    """A failure injected by a test."""


class CommitTracker:
    """Track table commits. The warehouse directory must be named ``warehouse``."""

    def __init__(self):
        self.made: list[str] = []
        self.last_plan = ""
        self._planned_crash = None

    def count(self, table: str) -> int:
        """Return the number of commits to the table."""
        return sum(path.endswith(f"/warehouse/{table}") for path in self.made)

    def crash(self, when: str, table: str, commit_offset: int) -> None:
        """Schedule one crash "before" or "after" the table's ``commit_offset``-th next commit."""
        self._planned_crash = (when, table, self.count(table) + commit_offset)

    def check(self, when: str, path: str) -> None:
        """Raise :class:`SimulatedCrash` if a crash is scheduled at this point."""
        table = path.rpartition("/warehouse/")[2]
        if self._planned_crash == (when, table, self.count(table) + (when == "before")):
            self._planned_crash = None
            raise SimulatedCrash(f"stopped {when} a commit to {table}")
