"""Parameters of a MinHash scan and their validation."""

from __future__ import annotations

from dataclasses import dataclass

SHINGLE_MODES = ("reference", "textbook")
SALT_MODES = ("product", "independent")


@dataclass(frozen=True)
class ScanParams:
    """Shingle size ``k``, ``bands`` x ``rows`` MinHash layout and modes.

    shingle_mode 'reference' leaves out the last window of every text (a text
    of n characters gives n - k shingles); 'textbook' keeps it.
    salt_mode 'product' salts row r of band b with b * r (bands share hash
    functions); 'independent' uses (b - 1) * rows + r.
    """

    k: int = 3
    bands: int = 100
    rows: int = 10
    shingle_mode: str = "reference"
    salt_mode: str = "product"

    def __post_init__(self) -> None:
        for name in ("k", "bands", "rows"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")
        if self.shingle_mode not in SHINGLE_MODES:
            raise ValueError(f"shingle_mode must be one of {SHINGLE_MODES}")
        if self.salt_mode not in SALT_MODES:
            raise ValueError(f"salt_mode must be one of {SALT_MODES}")

    def salt(self, band: int, row: int) -> int:
        """Salt appended to a token for row ``row`` of band ``band`` (both from 1)."""
        if self.salt_mode == "product":
            return band * row
        return (band - 1) * self.rows + row

    def salt_grid(self) -> tuple[list[int], list[list[int]]]:
        """Distinct salts in ascending order, and for each band and row the
        position of its salt in that list."""
        grid = [[self.salt(b, r) for r in range(1, self.rows + 1)]
                for b in range(1, self.bands + 1)]
        distinct = sorted({s for row in grid for s in row})
        pos = {s: i for i, s in enumerate(distinct)}
        return distinct, [[pos[s] for s in row] for row in grid]

    def as_dict(self) -> dict:
        return {"k": self.k, "bands": self.bands, "rows": self.rows,
                "shingle_mode": self.shingle_mode, "salt_mode": self.salt_mode}


DEFAULT = ScanParams()
