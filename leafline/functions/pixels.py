"""Streaming feature extraction and resizing for images, one strip of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEVELS = np.arange(256)
_QUANTILES = (0.05, 0.5, 0.95)


@dataclass(frozen=True)
class DecodedImage:
    """A lazily decoded image. ``format`` and ``mode`` describe the source file.

    ``strips`` is a single-use iterator that yields 8-bit RGB arrays of shape (rows, columns, 3), top to bottom.
    Each strip holds about a million pixels, regardless of the image size.
    """

    width: int
    height: int
    format: str
    mode: str
    strips: Iterator[np.ndarray]

    @classmethod
    def of(cls, pixels: np.ndarray) -> DecodedImage:
        """Wrap an in-memory pixel array, for example to test a model."""
        return cls(pixels.shape[1], pixels.shape[0], "PNG", "RGB", iter([pixels]))


def colour_totals(image: DecodedImage) -> np.ndarray:
    """Return the sum of each RGB channel over all pixels."""
    return sum(
        strip.sum(axis=0, dtype=np.uint32).sum(axis=0, dtype=np.int64)
        for strip in image.strips
    )


def colour_statistics(image: DecodedImage) -> np.ndarray:
    """Return the mean, standard deviation and three quantiles of R, G, B, R-G and B-G, scaled to [0, 1].

    The outer quantiles detect lesions that cover only a small part of a leaf.
    """
    histograms = np.zeros((5, 256))
    for strip in image.strips:
        red, green, blue = (
            strip[..., channel].astype(np.int16).ravel() for channel in range(3)
        )
        planes = red, green, blue, (red - green + 255) >> 1, (blue - green + 255) >> 1
        histograms += [np.bincount(plane, minlength=256) for plane in planes]
    histograms /= image.height * image.width
    mean = histograms @ _LEVELS
    std = np.sqrt(np.maximum(histograms @ _LEVELS**2 - mean**2, 0))
    cdf = histograms.cumsum(axis=1)
    return (
        np.concatenate(
            [mean, std, *((cdf < quantile).sum(axis=1) for quantile in _QUANTILES)]
        )
        / 255
    )


def resize_image(image: DecodedImage, height: int, width: int) -> np.ndarray:
    """Resize the image, using area averaging to downsample and nearest neighbour to upsample."""
    (tops, bottoms), (lefts, rights) = _source_pixel_ranges(
        image.height, height
    ), _source_pixel_ranges(image.width, width)
    sums = np.zeros((height, width, 3), np.int64)
    row_offset = 0
    for strip in image.strips:
        binned = np.add.reduceat(strip, lefts, axis=1, dtype=np.int64)
        prefix_sums = np.concatenate([np.zeros_like(binned[:1]), binned.cumsum(axis=0)])
        sums += (
            prefix_sums[(bottoms - row_offset).clip(0, len(strip))]
            - prefix_sums[(tops - row_offset).clip(0, len(strip))]
        )
        row_offset += len(strip)
    return sums / np.outer(bottoms - tops, rights - lefts)[..., None]


def _source_pixel_ranges(
    source_size: int, target_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop source indices of each output pixel along one axis."""
    starts = np.arange(target_size) * source_size // target_size
    return starts, np.maximum(np.append(starts[1:], source_size), starts + 1)
