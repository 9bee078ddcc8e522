"""Minimal raster drawing for charts, so that executors need no plotting library."""

import struct
import unicodedata
import zlib
from functools import lru_cache

import numpy as np

PALETTE = {
    "surface": "fcfcfb",
    "grid": "e1e0d9",
    "label": "52514e",
    "title": "0b0b0b",
    "blue": "2a78d6",
    "orange": "eb6834",
}

# A 5x7 bitmap font. Each block is a header row of characters above their glyph bitmaps.
_FONT = """
A     B     C     D     E     F     G     H     I     J     K     L     M     N     O     P
.###. ####. .###. ####. ##### ##### .###. #...# .###. ..### #...# #.... #...# #...# .###. ####.
#...# #...# #...# #...# #.... #.... #...# #...# ..#.. ...#. #..#. #.... ##.## ##..# #...# #...#
#...# #...# #.... #...# #.... #.... #.... #...# ..#.. ...#. #.#.. #.... #.#.# ##..# #...# #...#
##### ####. #.... #...# ####. ####. #.### ##### ..#.. ...#. ##... #.... #.#.# #.#.# #...# ####.
#...# #...# #.... #...# #.... #.... #...# #...# ..#.. ...#. #.#.. #.... #...# #..## #...# #....
#...# #...# #...# #...# #.... #.... #...# #...# ..#.. #..#. #..#. #.... #...# #..## #...# #....
#...# ####. .###. ####. ##### #.... .###. #...# .###. .##.. #...# ##### #...# #...# .###. #....

Q     R     S     T     U     V     W     X     Y     Z     0     1     2     3     4     5
.###. ####. .#### ##### #...# #...# #...# #...# #...# ##### .###. ..#.. .###. ####. ...#. #####
#...# #...# #.... ..#.. #...# #...# #...# #...# #...# ....# #...# .##.. #...# ....# ..##. #....
#...# #...# #.... ..#.. #...# #...# #...# .#.#. .#.#. ...#. #..## ..#.. ....# ....# .#.#. ####.
#...# ####. .###. ..#.. #...# #...# #.#.# ..#.. ..#.. ..#.. #.#.# ..#.. ...#. .###. #..#. ....#
#.#.# #.#.. ....# ..#.. #...# .#.#. #.#.# .#.#. ..#.. .#... ##..# ..#.. ..#.. ....# ##### ....#
#..#. #..#. ....# ..#.. #...# .#.#. ##.## #...# ..#.. #.... #...# ..#.. .#... ....# ...#. #...#
.##.# #...# ####. ..#.. .###. ..#.. #...# #...# ..#.. ##### .###. .###. ##### ####. ...#. .###.

6     7     8     9     +     -     .     ,     '     (     )     %     _     ?
.###. ##### .###. .###. ..... ..... ..... ..... ..#.. ...#. .#... ##..# ..... .###.
#.... ....# #...# #...# ..#.. ..... ..... ..... ..#.. ..#.. ..#.. ##..# ..... #...#
#.... ...#. #...# #...# ..#.. ..... ..... ..... ..... .#... ...#. ...#. ..... ....#
####. ..#.. .###. .#### ##### .#### ..... ..... ..... .#... ...#. ..#.. ..... ...#.
#...# ..#.. #...# ....# ..#.. ..... ..... ..... ..... .#... ...#. .#... ..... ..#..
#...# .#... #...# ....# ..#.. ..... ..... ..#.. ..... ..#.. ..#.. #..## ..... .....
.###. .#... .###. .###. ..... ..... ..#.. .#... ..... ...#. .#... #..## ##### ..#..
"""
CHARACTER_WIDTH, CHARACTER_HEIGHT = 6, 7

_GLYPHS = {
    character: np.array(
        [[pixel == "#" for pixel in row.split()[index] + "."] for row in bitmap_rows]
    )
    for header, *bitmap_rows in map(str.splitlines, _FONT.strip().split("\n\n"))
    for index, character in enumerate(header.split())
} | {" ": np.zeros((CHARACTER_HEIGHT, CHARACTER_WIDTH), bool)}
_PALETTE_INDEX = {name: index for index, name in enumerate(PALETTE)}


def _glyph(character: str) -> np.ndarray:
    if character not in _GLYPHS:
        # An accented letter falls back to the base letter in its Unicode name.
        character = (
            unicodedata.name(character, "?")
            .removeprefix("LATIN CAPITAL LETTER ")
            .split()[0]
        )
    return _GLYPHS.get(character, _GLYPHS["?"])


@lru_cache(maxsize=4096)
def _rasterize_text(text: str, size: int) -> np.ndarray:
    return (
        np.hstack([_glyph(character) for character in text.upper()])
        .repeat(size, 0)
        .repeat(size, 1)
    )


class Canvas:
    """An indexed-colour image that uses ``PALETTE``. Coordinates are in pixels from the top left corner."""

    def __init__(self, width: int, height: int):
        self.pixels = np.zeros((height, width), np.uint8)

    def box(
        self, left: float, top: float, right: float, bottom: float, colour: str
    ) -> None:
        """Fill a rectangle with inclusive bounds."""
        self.pixels[round(top) : round(bottom) + 1, round(left) : round(right) + 1] = (
            _PALETTE_INDEX[colour]
        )

    def line(self, xs: np.ndarray, ys: np.ndarray, colour: str) -> None:
        """Draw a polyline two pixels wide through the points."""
        distances = np.r_[0, np.cumsum(np.hypot(np.diff(xs), np.diff(ys)))]
        steps = np.arange(0, distances[-1] + 1)
        columns, rows = (
            np.interp(steps, distances, values).astype(int) for values in (xs, ys)
        )
        self.pixels[rows[:, None] + [0, 0, 1, 1], columns[:, None] + [0, 1, 0, 1]] = (
            _PALETTE_INDEX[colour]
        )

    def text(
        self,
        x: float,
        y: float,
        text: str,
        colour: str = "label",
        size: int = 2,
        align: float = 0,
    ) -> None:
        """Draw uppercase text centred on ``y``. ``align`` is 0, 0.5 or 1 for left, centre or right alignment at ``x``."""
        mask = _rasterize_text(text, size)
        top = round(y - len(mask) / 2)
        left = max(round(x - align * mask.shape[1]), 0)
        region = self.pixels[top : top + len(mask), left : left + mask.shape[1]]
        region[mask[: len(region), : region.shape[1]]] = _PALETTE_INDEX[colour]

    def png(self, title: str) -> bytes:
        """Encode the image as a PNG with ``title`` in its text metadata."""
        height, width = self.pixels.shape
        chunks = {
            b"IHDR": struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
            b"PLTE": bytes.fromhex("".join(PALETTE.values())),
            b"iTXt": b"Title\0\0\0\0\0" + title.encode(),
            b"IDAT": zlib.compress(np.pad(self.pixels, ((0, 0), (1, 0))).tobytes(), 2),
            b"IEND": b"",
        }
        return b"\x89PNG\r\n\x1a\n" + b"".join(
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
            for chunk_type, data in chunks.items()
        )
