"""Default license names and standard notices for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern with a unique ``name``; documents that match it get its ``label``.

    Use a license's name or its notice, not its full text.
    """

    name: str
    label: str
    text: str


# The names of the three most common licenses.
COMMON_NAMES = (
    Template("mit name", "mit", "MIT License"),
    Template("apache name", "apache", "Apache License"),
    Template("gpl name", "gpl", "General Public License"),
)

# Other license names and short identifiers.
OTHER_NAMES = (
    Template("lgpl name", "lgpl", "Lesser General Public License"),
    Template("agpl name", "agpl", "Affero General Public License"),
    Template("mpl name", "mpl", "Mozilla Public License"),
    Template("bsd name", "bsd", "BSD License"),
    Template("cc-by name", "cc-by", "Creative Commons Attribution"),
    Template("cc-by mark", "cc-by", "CC BY 4.0"),
    Template("cc-by-sa mark", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc mark", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd mark", "cc-by-nd", "CC BY-ND"),
    Template("cc0 mark", "cc0", "CC0 1.0"),
    Template("mit tag", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache tag", "apache", "SPDX-License-Identifier: Apache"),
    Template("gpl tag", "gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd tag", "bsd", "SPDX-License-Identifier: BSD"),
    Template("reserved mark", "all-rights-reserved", "All rights reserved"),
)

# The opening words of the notices that these licenses ask authors to include.
NOTICES = (
    Template(
        "mit notice",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    Template(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "bsd notice",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    Template(
        "isc notice",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
)

STANDARD_TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
