"""Wording of common licences and of the notices that name them."""

from __future__ import annotations

import re

_SOFTWARE = """
apache-2.0 | Licensed under the Apache License, Version 2.0 | Apache License, Version 2.0
apache-2.0 | Licensed under the Apache License 2.0 | Apache License 2.0
apache-2.0 | You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 | apache.org/licenses/LICENSE-2.0
bsd | Redistribution and use in source and binary forms, with or without modification, are permitted | source and binary forms
bsd | Redistribution and use in source and binary forms | source and binary forms
bsd | governed by a BSD-style license | BSD-style license
bsd | Released under the BSD License | BSD License
bsd | under the terms of the BSD License | BSD License
bsd | Released under the BSD 2-Clause License | BSD 2-Clause
bsd | Released under the BSD 3-Clause License | BSD 3-Clause
0bsd | for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" | fee is hereby granted. THE SOFTWARE IS PROVIDED
isc | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies | fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies
isc | Released under the ISC License | ISC License
isc | under the terms of the ISC License | ISC License
mit | Released under the MIT License | MIT License
mit | under the terms of the MIT License | MIT License
mit | obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies | deal in the Software without restriction
gpl | Licensed under the GNU General Public License, version 3 | GNU General Public License
gpl | redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation | GNU General Public License
gpl | GNU GPL | GNU GPL
gpl | GPLv2 | GPLv2
gpl | GPLv3 | GPLv3
lgpl | GNU LGPL | GNU LGPL
lgpl | LGPLv2 | LGPLv2
lgpl | LGPLv3 | LGPLv3
agpl | GNU AGPL | GNU AGPL
agpl | AGPLv3 | AGPLv3
artistic | Artistic License 1.0 | Artistic License 1.0
artistic | Artistic License 2.0 | Artistic License 2.0
artistic | under the Artistic License | under the Artistic License
artistic | under the terms of the Artistic License | terms of the Artistic License
lgpl | under the terms of the GNU Lesser General Public License | GNU Lesser General Public License
lgpl | under the terms of the GNU Library General Public License | GNU Library General Public License
agpl | under the terms of the GNU Affero General Public License | GNU Affero General Public License
mpl | subject to the terms of the Mozilla Public License | Mozilla Public License
mpl | Licensed under the Mozilla Public License 2.0 | Mozilla Public License
epl | under the terms of the Eclipse Public License | Eclipse Public License
bsl-1.0 | Distributed under the Boost Software License, Version 1.0 | Boost Software License
bsl-1.0 | obtaining a copy of the software and accompanying documentation covered by this license | accompanying documentation covered by this license
zlib | In no event will the authors be held liable for any damages arising from the use of this software | authors be held liable for any damages arising from the use of this software
unlicense | This is free and unencumbered software released into the public domain | unencumbered software released into the public domain
cc0 | has waived all copyright and related or neighboring rights to this work | waived all copyright and related or neighboring rights
cc0 | CC0 1.0 Universal | CC0 1.0
cc0 | Released under CC0 | under CC0
cc0 | Creative Commons Zero | Creative Commons Zero
cc0 | Creative Commons CC0 | Creative Commons CC0
cc0 | creativecommons.org/publicdomain/zero | creativecommons.org/publicdomain/zero
"""
_CREATIVE_COMMONS = {"by": "", "by-sa": "ShareAlike", "by-nd": "NoDerivatives", "by-nc": "NonCommercial",
                     "by-nc-sa": "NonCommercial ShareAlike", "by-nc-nd": "NonCommercial NoDerivatives"}
_SPDX = {"apache-2.0": "Apache-2.0", "bsd": "BSD", "0bsd": "0BSD", "isc": "ISC", "mit": "MIT", "gpl": "GPL", "lgpl": "LGPL",
         "agpl": "AGPL", "mpl": "MPL", "epl": "EPL", "bsl-1.0": "BSL-1.0", "zlib": "Zlib", "unlicense": "Unlicense",
         "cc0": "CC0"} | {f"cc-{code}": f"CC-{code}" for code in _CREATIVE_COMMONS}


def _notices() -> list[tuple[str, str, str]]:
    found = [tuple(line.split(" | ")) for line in _SOFTWARE.strip().split("\n")]
    found += [(label, notice.replace("License", "Licence"), phrase.replace("License", "Licence"))
              for label, notice, phrase in found if "License" in phrase]
    for code, terms in _CREATIVE_COMMONS.items():
        older = terms.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial").replace(
            "NoDerivatives", "NoDerivs")
        names = {f"Creative Commons Attribution {terms}", f"Creative Commons Attribution {older}",
                 f"creativecommons.org/licenses/{code}", f"licensed under CC {code}", f"available under CC {code}"}
        # "cc by" alone is also said of letters.
        names |= {f"CC {code} {v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0", "license")} if code == "by" else {f"CC {code}"}
        found += [(f"cc-{code}", name, name) for name in sorted(names)]
    return found + [(label, name, name) for label, code in _SPDX.items() for name in [f"SPDX-License-Identifier: {code}"]]


def words_of(text: str) -> str:
    """The lower-case words of `text`, a space between them."""
    return " ".join(re.findall(r"[a-z0-9]+", text.lower()))


#: (label, words of the notice, phrase of it that must be there).
NOTICES = [(label, words_of(notice), words_of(phrase)) for label, notice, phrase in _notices()]
