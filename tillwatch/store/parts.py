"""Append-only output folders with atomic, labelled writes."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrameWriter, SparkSession

from tillwatch.filesystem import Location

# Number of parts per log page. Only the last two pages are ever listed.
PAGE_PARTS = 32

_PATH_SAFE_REGEX = r"[A-Za-z0-9_.-]+"
_PART_NAME_REGEX = re.compile(rf"part=([0-9]+)-([a-z]+)-({_PATH_SAFE_REGEX})")
_NUMBERED_LABEL_REGEX = re.compile(r"(.*-)(0|[1-9][0-9]*)")
_SUMMARY_PREFIX = "summary-"


def validate_path_segment(name: str) -> str:
    """Check that ``name`` is safe to use in a path without escaping, and return it."""
    if not re.fullmatch(_PATH_SAFE_REGEX, name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True, order=True)
class Part:
    """A single Spark write, identified by its sequence number, kind and label.

    Attributes:
        covers: the names of the parts that were compacted into this one.
    """

    number: int
    kind: str
    label: str
    covers: Sequence[str] = field(default=(), compare=False)

    @property
    def name(self) -> str:
        """The name of the part's subfolder."""
        return f"part={self.number:09d}-{self.kind}-{self.label}"


@dataclass(frozen=True)
class _Summary:
    """The compacted state of the log pages before ``first_page``.

    Attributes:
        live: parts that had not been superseded at compaction time.
        unfinished: parts that had been started but not committed.
        labels: committed labels, stored as ranges of consecutive numeric suffixes per prefix.
    """

    first_page: int = 0
    live: Sequence[Part] = ()
    unfinished: Sequence[Part] = ()
    labels: dict[str, list[list[int]]] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "_Summary":
        fields = json.loads(text)
        parts = {
            name: [Part(**part) for part in fields[name]]
            for name in ("live", "unfinished")
        }
        return cls(**fields | parts)

    def has(self, label: str) -> bool:
        prefix, number = _split_numbered_label(label)
        return any(
            first <= number <= last for first, last in self.labels.get(prefix, ())
        )

    def labels_with(self, new_labels: Iterable[str]) -> dict[str, list[list[int]]]:
        labels = {
            prefix: [list(bounds) for bounds in ranges]
            for prefix, ranges in self.labels.items()
        }
        for prefix, number in map(_split_numbered_label, new_labels):
            ranges = labels.setdefault(prefix, [])
            if ranges and ranges[-1][1] == number - 1:
                ranges[-1][1] = number
            else:
                ranges.append([number, number])
        return labels


class PartFolder:
    """A folder with one subfolder, ``part=<number>-<kind>-<label>``, per write.

    A part becomes visible once Spark commits it and writes its ``_SUCCESS`` marker. Failed writes
    are therefore invisible, and a job can look up a label to check whether that step completed.
    Nothing is renamed, overwritten or deleted, so these guarantees also hold on object stores.

    Parts are discovered through ``_log``, whose old pages are compacted into a single summary, so
    the cost of a write doesn't grow with the number of previous writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Location(spark, path)
        self._summary = _Summary()
        self._last_page = 0
        self._committed: dict[Part, Part] = {}

    def parts(self, label: str | None = None) -> list[Part]:
        """Return recent or live committed parts, oldest first, optionally filtered by label."""
        return [part for part in self._known()[1] if label in (None, part.label)]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has ever been committed."""
        return not self.lacking([label])

    def lacking(self, labels: Iterable[str]) -> list[str]:
        """Return the labels that have no committed write."""
        summary, parts, _ = self._known()
        committed_labels = {part.label for part in parts}
        return [
            label
            for label in labels
            if label not in committed_labels and not summary.has(label)
        ]

    def next_number(self) -> int:
        """Return the next part's sequence number. Numbers of failed writes are not reused."""
        _, committed, uncommitted = self._known()
        return 1 + max((part.number for part in (*committed, *uncommitted)), default=0)

    def path_of(self, part: Part) -> str:
        """Return the path of a part's subfolder."""
        return f"{self.path}/{part.name}"

    def add(
        self,
        kind: str,
        label: str,
        writer: DataFrameWriter,
        superseded: Sequence[Part] = (),
    ) -> Part:
        """Save the output of ``writer`` as a new part."""
        part = Part(self.next_number(), kind, validate_path_segment(label))
        page, offset = divmod(part.number, PAGE_PARTS)
        self._folder.write_text(f"_log/{page}/{part.name}")
        if offset == 0 and page > 1:
            self._summarise(page, f"{_SUMMARY_PREFIX}{part.name}")
        if superseded:
            self._folder.write_text(
                f"{part.name}/_covers", " ".join(old.name for old in superseded)
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(self.path_of(part), mode="append")
        return part

    def live(self, parts: Sequence[Part]) -> list[Part]:
        """Return the parts the log must retain for readers. A plain output folder has none."""
        return []

    def _known(self) -> tuple[_Summary, list[Part], list[Part]]:
        """Return the latest summary and the committed and uncommitted parts the log still tracks."""
        summary, recent_parts = self._read_log()
        started = [*summary.unfinished, *recent_parts]
        for part in started:
            if part not in self._committed and self._folder.exists(
                f"{part.name}/_SUCCESS"
            ):
                covers_text = self._folder.read_text(f"{part.name}/_covers") or ""
                self._committed[part] = replace(part, covers=covers_text.split())
        committed = [
            self._committed[part] for part in started if part in self._committed
        ]
        uncommitted = [part for part in started if part not in committed]
        return summary, sorted([*summary.live, *committed]), uncommitted

    def _read_log(self) -> tuple[_Summary, list[Part]]:
        summary = self._summary
        page = self._last_page
        step = 1
        while step:
            page_exists = self._folder.exists(f"_log/{page + step}")
            page, step = (page + step, 2 * step) if page_exists else (page, step // 2)
        self._last_page, recent_parts = page, []
        while page >= summary.first_page:
            for name in self._folder.names(f"_log/{page}"):
                if match := _PART_NAME_REGEX.fullmatch(name):
                    recent_parts.append(Part(int(match[1]), match[2], match[3]))
                elif name.startswith(_SUMMARY_PREFIX) and page - 1 > summary.first_page:
                    summary = self._summary = _Summary.parse(
                        self._folder.read_text(f"_log/{name}")
                    )
            page -= 1
        return summary, recent_parts

    def _summarise(self, page: int, summary_name: str) -> None:
        """Compact all but this page and the previous one, where another writer may still start."""
        summary, *part_groups = self._known()
        cutoff = (page - 1) * PAGE_PARTS
        committed, uncommitted = (
            [part for part in parts if part.number < cutoff] for parts in part_groups
        )
        new_writes = [
            part for part in committed if not part.covers and part not in summary.live
        ]
        labels = summary.labels_with(part.label for part in new_writes)
        new_summary = _Summary(page - 1, self.live(committed), uncommitted, labels)
        self._folder.write_text(f"_log/{summary_name}", json.dumps(asdict(new_summary)))
        # Readers rely on this empty marker file, so they never see a partially written summary.
        self._folder.write_text(f"_log/{page}/{summary_name}")


def _split_numbered_label(label: str) -> tuple[str, int]:
    match = _NUMBERED_LABEL_REGEX.fullmatch(label)
    return (match[1], int(match[2])) if match else (label, -1)
