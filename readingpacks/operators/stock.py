"""Candidate pools for a draw, backed by either a single corpus scan or postcode index lookups."""

from pyspark.sql import DataFrame

from readingpacks.operators.corpus import current_with_theme, fits
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources.postcode_index import PostcodeIndex

_CANDIDATE_COLUMNS = ("reference", "theme", "postcode")
_VERSION_COLUMNS = (*_CANDIDATE_COLUMNS, "load_no")


def _exclude_withdrawn(df: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
    return df if withdrawn is None else df.join(withdrawn, "reference", "left_anti")


class ScannedCandidatePool:
    """Pool of current contributions that have a theme and are not ``withdrawn``.

    Building the pool is a draw's only scan of the text, and precomputed sizes avoid reading the text at all.
    """

    def __init__(
        self, contributions: DataFrame, max_chars: int, withdrawn: DataFrame | None
    ) -> None:
        keys = current_with_theme(
            contributions, "postcode", fits(contributions, max_chars)
        )
        self._keys = checkpoint(_exclude_withdrawn(keys, withdrawn))

    def candidates(self, codes: DataFrame | None = None) -> DataFrame:
        """Return ``reference``, ``theme`` and ``postcode`` of eligible rows, covering at least the given ``codes``."""
        return self._keys.filter("fits").select(*_CANDIDATE_COLUMNS)

    def versions(self, requested: DataFrame) -> DataFrame:
        """Return the candidate columns and ``load_no`` for at least the ``requested`` references, regardless of size."""
        return self._keys.select(*_VERSION_COLUMNS)


class IndexedCandidatePool:
    """Equivalent of :class:`ScannedCandidatePool` that reads only the parts of ``index`` that a draw requests."""

    def __init__(
        self, index: PostcodeIndex, version_keys: DataFrame, withdrawn: DataFrame | None
    ) -> None:
        self._index = index
        self._version_keys = version_keys
        self._withdrawn = withdrawn
        self._codes_asked_for: set[str] = set()
        self._was_read_whole = False

    def candidates(self, codes: DataFrame | None = None) -> DataFrame:
        """Return the ``reference``, ``theme`` and ``postcode`` columns of :meth:`entries`."""
        return self.entries(codes).select(*_CANDIDATE_COLUMNS)

    def entries(self, codes: DataFrame | None = None) -> DataFrame:
        """Read the non-withdrawn index entries matching ``codes``, or all of them if ``codes`` is None.

        ``codes`` has one column of postcodes or departments. The registers bound its size, so it is safe to collect.
        """
        if codes is None:
            entries, self._was_read_whole = self._index.read(), True
        else:
            prefixes = {code for (code,) in codes.distinct().collect()}
            self._codes_asked_for.update(prefixes)
            entries = self._index.starting_with(prefixes)
        return _exclude_withdrawn(entries, self._withdrawn)

    def versions(self, requested: DataFrame) -> DataFrame:
        """Look up ``requested`` references in the index zones already read, falling back to the corpus version keys."""
        references = checkpoint_and_measure(
            _exclude_withdrawn(
                requested.select("reference").dropna().distinct(), self._withdrawn
            )
        )
        zones = {code[:2] for code in self._codes_asked_for.copy()}
        index_entries = (
            self._index.read()
            if self._was_read_whole
            else self._index.starting_with(zones)
        )
        matched = checkpoint_and_measure(
            index_entries.join(references.for_join(), "reference", "left_semi").select(
                *_VERSION_COLUMNS
            )
        )
        unmatched = checkpoint_and_measure(
            references.rows.join(matched.for_join(), "reference", "left_anti")
        )
        if not unmatched.n_rows:
            return matched.rows
        fallback_keys = current_with_theme(
            unmatched.fetch(self._version_keys, "reference"), "postcode"
        )
        return matched.rows.union(checkpoint(fallback_keys.select(*_VERSION_COLUMNS)))


CandidatePool = ScannedCandidatePool | IndexedCandidatePool
