"""Templates for license detection: short phrases and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. If ``exact`` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Notice texts prescribed by the licenses or recommended by their publishers.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_COMMONS_NOTICE = "licensed under a Creative Commons {} 4.0 International License"

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl-2", _GNU_NOTICE.format("General", "2")),
    Template("gpl-3", _GNU_NOTICE.format("General", "3")),
    Template("lgpl-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    Template("lgpl-3", _GNU_NOTICE.format("Lesser General", "3")),
    Template("agpl-3", _GNU_NOTICE.format("Affero General", "3")),
    Template("gpl-2", "GNU General Public License, version 2", exact=True),
    Template("gpl-3", "GNU General Public License, version 3", exact=True),
    Template("bsd-2-clause", _BSD_CLAUSES),
    Template("bsd-3-clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc-by", _COMMONS_NOTICE.format("Attribution")),
    Template("cc-by-sa", _COMMONS_NOTICE.format("Attribution-ShareAlike")),
    Template("cc-by-nd", _COMMONS_NOTICE.format("Attribution-NoDerivatives")),
    Template("cc-by-nc", _COMMONS_NOTICE.format("Attribution-NonCommercial")),
    Template(
        "cc-by-nc-sa", _COMMONS_NOTICE.format("Attribution-NonCommercial-ShareAlike")
    ),
    Template(
        "cc-by-nc-nd", _COMMONS_NOTICE.format("Attribution-NonCommercial-NoDerivatives")
    ),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("all-rights-reserved", "All rights reserved.", exact=True),
)

TEMPLATES = PHRASES + NOTICES
