"""Pipeline settings and their defaults."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from pathlib import Path

DEFAULT_THRESHOLD = 0.6
DEFAULT_EXTENSIONS = (".png", ".jpg", ".jpeg")

ENVIRONMENT_PREFIX = "LEAFLINE_"

_PATH_SETTINGS = ("storage_root", "store_dir", "outputs_dir", "model_path")
# Extensions of common image formats that the pipeline cannot parse.
_UNSUPPORTED_IMAGE_EXTENSIONS = frozenset(
    ".avif .bmp .dng .gif .heic .heif .jp2 .jxl .tif .tiff .webp".split()
)
_YES = ("1", "true", "yes", "on")
_NO = ("0", "false", "no", "off")


@dataclass(frozen=True)
class Settings:
    """Configuration for image discovery, scoring and file routing."""

    low_confidence_threshold: float = DEFAULT_THRESHOLD
    supported_extensions: tuple[str, ...] = DEFAULT_EXTENSIONS
    use_stub_model: bool = True
    model_path: str | None = None

    # Image directories, relative to the storage root.
    inbox_dir: str = "inbox"
    processed_dir: str = "processed"
    archive_dir: str = "archive"
    review_dir: str = "review"
    corrected_dir: str = "corrected"

    # Number of tasks the watcher distributes each poll's files across.
    poll_tasks: int = 4

    # CLI only; library jobs take their paths as arguments.
    storage_root: str = "images"
    store_dir: str = "store"
    outputs_dir: str = "outputs"
    log_level: str = "INFO"

    def __post_init__(self) -> None:
        if not 0 <= self.low_confidence_threshold <= 1:
            raise ValueError(
                f"The threshold must lie in 0 to 1, not {self.low_confidence_threshold}"
            )
        if not all(
            re.fullmatch(r"\.[^./]+", extension)
            for extension in self.supported_extensions
        ):
            raise ValueError(
                f"Each extension must look like '.jpg': {self.supported_extensions}"
            )
        if unsupported := _UNSUPPORTED_IMAGE_EXTENSIONS.intersection(
            map(str.lower, self.supported_extensions)
        ):
            raise ValueError(
                f"Only PNG and JPEG can be read, so every {min(unsupported)} file would be filed as invalid"
            )
        if self.poll_tasks < 1:
            raise ValueError(f"A poll needs at least one task, not {self.poll_tasks}")
        for folder in (
            self.inbox_dir,
            self.processed_dir,
            self.archive_dir,
            self.review_dir,
            self.corrected_dir,
        ):
            if folder.startswith("/") or ":/" in folder:
                raise ValueError(
                    f"The storage's folders are named relative to its root, unlike {folder}"
                )

    @classmethod
    def load(
        cls, path: str | Path | None = None, environment: Mapping[str, str] = os.environ
    ) -> Settings:
        """Load the defaults, overridden by a TOML file and then by ``LEAFLINE_<FIELD>`` environment variables.

        ``path`` falls back to ``LEAFLINE_CONFIG``. Relative paths in the file are resolved
        against the file's directory, and unknown keys raise ``ValueError``.
        """
        path = path or environment.get(f"{ENVIRONMENT_PREFIX}CONFIG")
        overrides = _read_settings_file(Path(path)) if path else {}
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        for field in fields(cls):
            if (
                env_value := environment.get(ENVIRONMENT_PREFIX + field.name.upper())
            ) is not None:
                overrides[field.name] = _PARSERS_BY_TYPE.get(type(field.default), str)(
                    env_value
                )
        return cls(**overrides)


def _read_settings_file(path: Path) -> dict[str, object]:
    config = tomllib.loads(path.read_text(encoding="utf-8"))
    for name in config.keys() & _PATH_SETTINGS:
        if ":/" not in config[name]:
            config[name] = str((path.parent / config[name]).resolve())
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }


def _parse_bool(text: str) -> bool:
    normalized = text.strip().lower()
    if normalized not in _YES + _NO:
        raise ValueError(f"Expected one of {', '.join(_YES + _NO)}, not {text!r}")
    return normalized in _YES


_PARSERS_BY_TYPE: dict[type, Callable[[str], object]] = {
    bool: _parse_bool,
    int: int,
    float: float,
    tuple: lambda text: tuple(item.strip() for item in text.split(",")),
}
