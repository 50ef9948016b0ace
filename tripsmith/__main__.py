import sys

from tripsmith.cli import main

sys.exit(main())
