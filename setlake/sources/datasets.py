"""Landing zone dataset definitions: sources, file names and schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

# Directory names of the two sources.
CATALOG = "Catalog"
USERS = "Users"

# File format of each source, in the order a full load processes them.
SOURCE_FORMATS = {USERS: "json", CATALOG: "csv"}

# If a dataset name contains this keyword, its file name gets an underscore at index len(INVENTORY_KEYWORD).
INVENTORY_KEYWORD = "Inventory"

OWNED_RESULTS_TYPE = (
    "array<struct<quantity: int, include_spares: boolean,"
    " set: struct<set_num: string, name: string, year: int, num_parts: int>>>"
)


@dataclass(frozen=True)
class Dataset:
    """A single feed. ``schema`` is inferred if omitted, and CSV headers must contain the ``required`` columns.

    ``delivered_by`` defines the file format and naming. It is optional for the two standard sources.
    """

    source: str
    name: str
    schema: str | None = None
    required: tuple[str, ...] = ()
    delivered_by: Source | None = field(default=None, compare=False, repr=False)

    def __str__(self) -> str:
        return f"{self.source}/{self.name}"

    @property
    def file_format(self) -> str:
        return self._source.file_format

    @property
    def multi_line(self) -> bool:
        return self._source.multi_line

    @property
    def file_name(self) -> str:
        """The file that a day's folder is expected to hold, such as ``inventory_parts.csv``."""
        split_index = len(INVENTORY_KEYWORD)
        stem = (
            f"{self.name[:split_index]}_{self.name[split_index:]}"
            if INVENTORY_KEYWORD in self.name
            else self.name
        )
        return self._source.file_names.get(
            self.name, f"{stem.lower()}.{self.file_format}"
        )

    def path_on(self, day: date) -> str:
        """Return the file path for ``day``, relative to the landing zone root."""
        return f"{self}/{day:%Y/%m/%d}/{self.file_name}"

    @property
    def _source(self) -> Source:
        return self.delivered_by or Source(self.source, SOURCE_FORMATS[self.source])


@dataclass(frozen=True)
class Source:
    """A directory of datasets that share a file format, either ``csv`` or ``json``.

    ``multi_line`` allows JSON documents to span multiple lines. ``file_names`` overrides the default file
    names and ``schemas`` declares column types; both are keyed by dataset name.
    """

    name: str
    file_format: str
    multi_line: bool = False
    file_names: Mapping[str, str] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in ("csv", "json"):
            raise ValueError(
                f"source {self.name} must deliver csv or json, not {self.file_format}"
            )

    def delivering(self, dataset: Dataset) -> Dataset:
        return replace(
            dataset,
            schema=self.schemas.get(dataset.name, dataset.schema),
            delivered_by=self,
        )


SOURCES = tuple(
    Source(name, file_format) for name, file_format in SOURCE_FORMATS.items()
)

SETS = Dataset(
    CATALOG,
    "Sets",
    "row_id bigint, drop_date date, set_num string, name string, year int, theme_id bigint,"
    " num_parts int, img_url string, landed_at timestamp",
    required=("set_num", "name", "year", "theme_id", "num_parts", "img_url"),
)
THEMES = Dataset(
    CATALOG,
    "Themes",
    "row_id bigint, drop_date date, id bigint, name string, parent_id bigint",
    required=("id", "name"),
)
INVENTORIES = Dataset(
    CATALOG, "Inventories", "id bigint, version_no int, set_num string"
)
INVENTORY_PARTS = Dataset(
    CATALOG,
    "InventoryParts",
    "inventory_id bigint, part_num string, color_id bigint, quantity int, is_spare boolean",
)
INVENTORY_SETS = Dataset(
    CATALOG, "InventorySets", "inventory_id bigint, set_num string, quantity int"
)
OWNED_PAGES = Dataset(
    USERS,
    "Sets",
    "page_id bigint, drop_date date, user_id bigint, list_id bigint, page_no int, total_count int,"
    f" results {OWNED_RESULTS_TYPE}, fetched_at timestamp, landed_at timestamp",
)

# The profile feed has different schemas in single-owner and multi-account landing zones.
OWNER_PROFILE = Dataset(
    USERS,
    "Profile",
    "drop_date date, user_id bigint, username string, fetched_at timestamp",
)
ACCOUNT_PROFILES = Dataset(
    USERS,
    "Profile",
    "fetch_id bigint, drop_date date, user_id bigint, username string, home_region string,"
    " fetched_at timestamp, landed_at timestamp",
)

INVENTORY_DATASETS = (INVENTORIES, INVENTORY_PARTS, INVENTORY_SETS)

# Input datasets required to build the star schema.
DAILY_INPUTS = (SETS, THEMES, OWNER_PROFILE, OWNED_PAGES)
DAILY_INPUTS_BY_OWNER = (SETS, THEMES, ACCOUNT_PROFILES, OWNED_PAGES)

ONE_OWNER_DATASETS = DAILY_INPUTS + INVENTORY_DATASETS
MANY_OWNER_DATASETS = DAILY_INPUTS_BY_OWNER + INVENTORY_DATASETS
