"""Default templates for licence scanning: licence names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies a licence.

    ``text`` must contain at least one key phrase in braces, and key phrases must match verbatim. ``confidence`` is the
    score of a complete match: a licence name alone is weaker evidence than a full notice.
    """

    name: str
    label: str
    confidence: float
    text: str


COMMON_NAMES = (
    Template("mit-name", "mit", 0.6, "{MIT License}"),
    Template("apache-name", "apache", 0.6, "{Apache License}"),
    Template("gpl-name", "gpl", 0.6, "{General Public License}"),
)

OTHER_NAMES = (
    Template("lgpl-name", "lgpl", 0.7, "{Lesser General Public License}"),
    Template("agpl-name", "agpl", 0.7, "{Affero General Public License}"),
    Template("gfdl-name", "gfdl", 0.7, "{GNU Free Documentation License}"),
    Template("mpl-name", "mpl", 0.6, "{Mozilla Public License}"),
    Template("epl-name", "epl", 0.6, "{Eclipse Public License}"),
    Template("bsd-name", "bsd", 0.6, "{BSD License}"),
    Template("cc0-name", "cc0", 0.6, "{CC0 1.0}"),
    Template("cc-by-name", "cc-by", 0.6, "{CC BY 4.0}"),
    Template("cc-by-sa-name", "cc-by-sa", 0.6, "{CC BY-SA}"),
    Template("cc-by-nc-name", "cc-by-nc", 0.6, "{CC BY-NC}"),
    Template("cc-by-nd-name", "cc-by-nd", 0.6, "{CC BY-ND}"),
    Template(
        "cc-by-title", "cc-by", 0.8, "{Creative Commons Attribution 4.0} International"
    ),
    Template(
        "cc-by-sa-title", "cc-by-sa", 0.8, "{Creative Commons Attribution-ShareAlike}"
    ),
    Template(
        "cc-by-nc-title",
        "cc-by-nc",
        0.8,
        "{Creative Commons Attribution-NonCommercial}",
    ),
    Template(
        "cc-by-nd-title",
        "cc-by-nd",
        0.8,
        "{Creative Commons Attribution-NoDerivatives}",
    ),
    Template("rights-reserved", "all-rights-reserved", 0.5, "{All rights reserved}"),
)

# SPDX tags, and the opening words of each licence's published grant or file header.
NOTICES = (
    Template("mit-tag", "mit", 1.0, "{SPDX-License-Identifier: MIT}"),
    Template("apache-tag", "apache", 1.0, "{SPDX-License-Identifier: Apache}"),
    Template("gpl-tag", "gpl", 1.0, "{SPDX-License-Identifier: GPL}"),
    Template("bsd-tag", "bsd", 1.0, "{SPDX-License-Identifier: BSD}"),
    Template("mit-notice", "mit", 0.9, "Released under the {MIT License}"),
    Template(
        "apache-notice",
        "apache",
        0.9,
        "Licensed under the {Apache License}, Version 2.0",
    ),
    Template(
        "gpl-notice",
        "gpl",
        0.9,
        "licensed under the GNU {General Public License}, version",
    ),
    Template("cc-by-nc-notice", "cc-by-nc", 0.9, "Licensed under {CC BY-NC} 4.0"),
    Template(
        "mit-grant",
        "mit",
        1.0,
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache-header",
        "apache",
        1.0,
        'Licensed under the {Apache License}, Version 2.0 (the "License"); you may not use this file '
        "{except in compliance} with the License",
    ),
    Template(
        "gpl-header",
        "gpl",
        1.0,
        "This program is {free software}: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation",
    ),
    Template(
        "bsd-grant",
        "bsd",
        1.0,
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        1.0,
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or "
        "{without fee is hereby granted}",
    ),
    Template(
        "mpl-header",
        "mpl",
        1.0,
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. 2.0",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        1.0,
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
