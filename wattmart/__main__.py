from wattmart.cli import main

raise SystemExit(main())
