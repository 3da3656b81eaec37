"""Parse product ids from photo file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    lit,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

PHOTO_EXTENSION = ".png"

_STEM_AND_EXTENSION = r"(?s)^(\.*+[^.].*)\.[^.]*+\z"
_NUMBER_AND_EXTENSION = r"^(?:0|-?[1-9][0-9]*+)(?:\.[^.]*+)?\z"


def stem(file_name: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots do not start an extension."""
    return regexp_replace(file_name, _STEM_AND_EXTENSION, "$1")


def parse_item_id(file_name: Column | str) -> Column:
    """Parse the file's stem as a product id. Return null unless it is a canonical integer, e.g. for ``007.png``."""
    item_id = substring_index(file_name, ".", 1).try_cast("bigint")
    return when(rlike(file_name, lit(_NUMBER_AND_EXTENSION)), item_id)


def parse_photo_item_id(file_name: Column | str) -> Column:
    """Return the product id if the file is named exactly ``<item_id>.png``, as the loader requires, else null."""
    return when(endswith(file_name, lit(PHOTO_EXTENSION)), parse_item_id(file_name))
