"""Errors raised by series queries and request jobs."""

from __future__ import annotations


class SeriesQueryError(ValueError):
    """Base class of request errors."""


class UnknownMetricError(SeriesQueryError):
    """The requested metric names no dictionary entry of kind ``metrics``."""

    def __init__(self, metric: str):
        super().__init__(f"unknown metric: {metric!r}")
        self.metric = metric


class InvalidPatternError(SeriesQueryError):
    """A name pattern is not a valid regular expression."""


class InvalidTagError(SeriesQueryError):
    """A requested tag is malformed, or unknown when unknown tags are not allowed."""


class InvalidRequestError(SeriesQueryError):
    """One or more rows of a request table are malformed."""

    def __init__(self, query_ids: list[str]):
        super().__init__("invalid requests: " + ", ".join(map(repr, query_ids)))
        self.query_ids = query_ids


class MalformedCellsError(SeriesQueryError):
    """Live cells that cannot be decoded were found where none were allowed.

    ``total`` counts them all and ``cells`` holds examples;
    :func:`seriesframe.operators.decode.malformed_cells` lists every one."""

    def __init__(self, cells: list[tuple[str, str]], total: int):
        shown = ", ".join(f"{k}/{q}" for k, q in cells)
        super().__init__(f"{total} malformed cells; malformed_cells() lists them. "
                         f"Row key/qualifier of the first: {shown}")
        self.cells = cells
        self.total = total


class FolderInUseError(ValueError):
    """The folder given for a result holds files already."""

    def __init__(self, path: str):
        super().__init__(f"{path!r} isn't empty; nothing is ever deleted, so name a new or an empty folder")
        self.path = path


class DictionaryFullError(ValueError):
    """A kind of the dictionary has fewer free UIDs than there are new names."""

    def __init__(self, kind: str, new_names: int, free: int):
        super().__init__(f"{new_names} new names of kind {kind!r}, but only {free} UIDs are free")
        self.kind = kind
