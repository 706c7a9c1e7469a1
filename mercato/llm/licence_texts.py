"""Licence texts and standard file headers, and the phrases without which a text isn't that licence."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    key_phrases: tuple[str, ...]


def _gnu(licence: str, version: str) -> str:
    return (f"you can redistribute it and/or modify it under the terms of the {licence} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


GPL, LGPL, AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero "))

TEMPLATES = (
    Template("gpl-3", _gnu(GPL, "3"), (GPL, "version 3")),
    Template("gpl-2", _gnu(GPL, "2"), (GPL, "version 2")),
    Template("lgpl", _gnu(LGPL, "3"), (LGPL,)),
    Template("lgpl", _gnu(LGPL, "2.1"), (LGPL,)),
    Template("agpl", _gnu(AGPL, "3"), (AGPL,)),
    Template("gpl-3", "GNU General Public License version 3", ("GNU General Public License version 3",)),
    Template("gpl-2", "GNU General Public License version 2", ("GNU General Public License version 2",)),
    Template("gpl-3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Everyone is permitted to copy and distribute "
             "verbatim copies of this license document, but changing it is not allowed.", ("version 3 29 June 2007",)),
    Template("gpl-2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991. Everyone is permitted to copy and distribute "
             "verbatim copies of this license document, but changing it is not allowed.", ("version 2 June 1991",)),
    Template("lgpl", LGPL, (LGPL,)),
    Template("agpl", AGPL, (AGPL,)),
    Template("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
             "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
             ("Apache License Version 2",)),
    Template("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
             'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
             "the License for the specific language governing permissions and limitations under the License.",
             ("without warranties or conditions of any kind", "permissions and limitations under the license")),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             'associated documentation files (the "Software"), to deal in the Software without restriction, including '
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
             "of the Software", ("free of charge to any person obtaining a copy",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy",
             ("permission is hereby granted free of charge to any person obtaining a copy",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
             "this list of conditions and the following disclaimer.",
             ("redistribution and use in source and binary forms",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification",
             ("redistribution and use in source and binary forms with or without modification",)),
    Template("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
             ("bsd style license",)),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
             ("for any purpose with or without fee",)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
             "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
             ("Mozilla Public License v 2 0",)),
    Template("mpl-2", "Mozilla Public License, v. 2.0", ("Mozilla Public License v 2 0",)),
    Template("mpl-2", "Mozilla Public License version 2.0", ("Mozilla Public License version 2 0",)),
    Template("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
             "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0", ("Eclipse Public License",)),
    Template("unlicense", "This is free and unencumbered software released into the public domain.",
             ("released into the public domain",)),
    Template("unlicense", "released into the public domain", ("released into the public domain",)),
    Template("cc0", "CC0 1.0 Universal", ("CC0 1 0 Universal",)),
    Template("cc-by-sa", "CC BY-SA", ("cc by sa",)),
    Template("cc-by-nd", "CC BY-ND", ("cc by nd",)),
)
