"""A stand-in for a database: it keeps each request in a file and works out the final contents."""

import time
import uuid
from pathlib import Path


class RequestRecorder:
    """``send`` is a sender that tasks can take along."""

    def __init__(self, folder: Path):
        def send(body: bytes, content_type: str) -> None:
            (folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(body)

        folder.mkdir()
        self._folder, self.send = folder, send

    def requests(self) -> list[list[str]]:
        """The lines of each request, in order of arrival."""
        return [
            file.read_text().splitlines() for file in sorted(self._folder.iterdir())
        ]

    def points(self) -> list[tuple[str]]:
        """The last line for each series and time."""
        lines = [line for request in self.requests() for line in request]
        return list({tuple(line.split(" ")[::2]): (line,) for line in lines}.values())

    def statements(self) -> list[tuple[str]]:
        """The statements that are left after all updates."""
        graph = set()
        for opening, *lines, _ in self.requests():
            if opening.startswith("INSERT DATA"):
                graph |= set(lines)
            else:
                withdrawn = tuple(line.strip("()") for line in lines)
                graph = {
                    statement
                    for statement in graph
                    if not statement.startswith(withdrawn)
                }
        return [(statement,) for statement in graph]
