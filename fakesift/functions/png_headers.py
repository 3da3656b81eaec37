"""Inspect the PNG header in ``file_bytes`` without decoding the image."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fakesift.kernels.png import SIGNATURE

_DEPTH, _COLOUR, _INTERLACE = (
    f"hex(substr(file_bytes, {position}, 1))" for position in (25, 26, 29)
)


def is_interlaced_or_non_8bit_png() -> Column:
    """Check whether the file is a PNG ending in an IEND chunk that is interlaced or has a bit depth other than 8."""
    is_png = f"startswith(file_bytes, X'{SIGNATURE.hex()}') AND substr(file_bytes, -8, 4) = binary('IEND')"
    return expr(
        f"({is_png} AND ({_DEPTH} IN ('01', '02', '04', '10') OR {_INTERLACE} = '01')) IS TRUE"
    )


def is_16bit_greyscale() -> Column:
    """Check whether a PNG is 16-bit greyscale, with or without alpha."""
    return expr(f"{_DEPTH} = '10' AND {_COLOUR} IN ('00', '04')")
