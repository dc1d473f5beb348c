from burdenmart.cli import main

main()
