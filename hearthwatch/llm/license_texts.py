"""Default patterns for the license scanner, as (label, text) pairs."""

# License names, matched word for word anywhere in a document.
PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version 3 of the License, or (at
    your option) any later version.
"""
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard grants and notices of common licenses, fuzzy-matched to tolerate minor edits.
TEMPLATES = (
    ("mit", "under the MIT License"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
        """,
    ),
    ("apache", "under the Apache License, Version 2.0"),
    (
        "apache",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        """,
    ),
    (
        "bsd",
        """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    (
        "mpl",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((label, f"under the {name}") for label, name in _GNU_NAMES.items()),
    *((label, _GNU_NOTICE.format(name=name)) for label, name in _GNU_NAMES.items()),
    ("cc0", "CC0 1.0 Universal"),
    *((label, f"{label} 4.0") for label in _CREATIVE_COMMONS_NAMES),
    *(
        (label, f"Creative Commons {name} 4.0")
        for label, name in _CREATIVE_COMMONS_NAMES.items()
    ),
    ("all-rights-reserved", "All rights reserved."),
)
