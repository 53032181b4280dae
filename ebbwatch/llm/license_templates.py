"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. A fuzzy match must contain all the ``key_phrases``.

    A template without key phrases is a mention, and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The three mentions that reports list by position.
CORE_MENTIONS = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names and identifiers, keyed by label.
_MENTIONS = {
    "agpl-3": (
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": ("Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "bsd-2-clause": ("BSD 2-Clause",),
    "bsd-3-clause": ("BSD 3-Clause",),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nc-nd": (
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "cc-by-nc-sa": (
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "gpl-2": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "lgpl-3": (
        "GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "mit": ("SPDX-License-Identifier: MIT",),
    "mpl-2": (
        "Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_PHRASES = ("source and binary forms", "must reproduce the above copyright notice")


def _gnu_notice(label: str, name: str, version: str) -> Template:
    return Template(
        label,
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version.",
        (name, f"version {version} of the License"),
    )


# Opening text of each license or of its standard file header notice.
_NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "2.0", "in compliance with the License"),
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS, _BSD_PHRASES),
    Template(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        (*_BSD_PHRASES, "endorse or promote"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
        ("unencumbered software", "into the public domain"),
    ),
    _gnu_notice("gpl-2", "GNU General Public License", "2"),
    _gnu_notice("gpl-3", "GNU General Public License", "3"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3", "GNU Lesser General Public License", "3"),
    _gnu_notice("agpl-3", "GNU Affero General Public License", "3"),
)

TEMPLATES = (
    *CORE_MENTIONS,
    *(Template(label, text) for label, texts in _MENTIONS.items() for text in texts),
    *_NOTICE_TEMPLATES,
)
